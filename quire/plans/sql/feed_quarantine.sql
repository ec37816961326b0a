-- Rejected feed lines with their reason.
SELECT seq_no, file_name, line_no, reason, line FROM feed_classified WHERE reason IS NOT NULL
