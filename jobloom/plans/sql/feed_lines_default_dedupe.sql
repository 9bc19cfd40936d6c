-- One row per landed line id (copies are equal in every column).
SELECT DISTINCT line_id, path, line_no, value FROM feed_lines
