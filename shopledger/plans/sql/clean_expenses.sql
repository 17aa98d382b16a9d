-- The cleaned table as typed by the prelude.
SELECT * FROM ce
