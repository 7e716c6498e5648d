WITH {valid_events},
seen AS (SELECT DISTINCT house_zipcode AS zip, user_id FROM events WHERE user_id IS NOT NULL),
viewers AS (SELECT zip, count(*) AS n FROM seen GROUP BY zip),
common AS (
  SELECT a.zip, b.zip AS other, count(*) AS n
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.zip <> b.zip
  GROUP BY a.zip, b.zip
),
scored AS (
  SELECT c.zip, c.other, c.n, c.n / (v.n + w.n - c.n) AS overlap
  FROM common c JOIN viewers v ON v.zip = c.zip JOIN viewers w ON w.zip = c.other
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY overlap DESC, other) AS rank FROM scored)
SELECT zip AS house_zipcode, rank, other AS other_zipcode, n AS common_viewers, overlap FROM ranked WHERE rank <= 10
