"""Jobs that write: the nightly refresh, the incremental refresh and the month close."""
