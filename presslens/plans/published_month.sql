-- The month under which the column published is filed.
CASE WHEN {{published_time}} IS NULL THEN 'unknown' ELSE published[:6] END
