-- Open-tier row counts, blank sale ids and open lines without a known header.
SELECT
    (SELECT count(*) FROM open_sales)::BIGINT AS open_sales_rows,
    (SELECT count(*) FROM open_lines)::BIGINT AS open_lines_rows,
    (SELECT count(*) FROM cs WHERE tier = 'open' AND sale_id IS NULL)::BIGINT AS blank_sale_ids,
    (SELECT count(*) FROM ol WHERE sale_id IS NULL
        OR sale_id NOT IN (SELECT sale_id FROM cs WHERE sale_id IS NOT NULL))::BIGINT AS orphan_open_lines,
    (SELECT count(*) FROM open_sales) > 0 AS ready
