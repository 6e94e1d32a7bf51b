-- Feed rows per exact status.
SELECT status, count(*) AS count FROM feed GROUP BY status
