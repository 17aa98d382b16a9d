"""Writers: plain table writes, safe publishing and text export."""
