-- over clean app tables
, vals AS (
    SELECT CAST(COUNT(c.user_id) AS DOUBLE) AS x
    FROM c_comments c
    FULL OUTER JOIN c_users u ON u.id = c.user_id
    GROUP BY u.username, u.id
    HAVING COUNT(c.user_id) != 0
),
raw_stats AS (
    SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM vals
),
widths AS (
    SELECT *, (hi - lo) / (ln(n) / ln(2) + 1) AS sturges, 2 * (q3 - q1) * pow(n, -1.0 / 3.0) AS fd
    FROM raw_stats
),
stats AS (
    SELECT lo, hi, n,
           GREATEST(1, COALESCE(CAST(CEIL((hi - lo) / NULLIF(CASE WHEN q3 - q1 > 0 THEN LEAST(sturges, fd)
                                                              ELSE sturges END, 0)) AS BIGINT), 1)) AS bins
    FROM widths
)
, bounds AS (
    SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
           CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi,
           bins
    FROM stats
    WHERE n > 0
),
edges AS (SELECT lo, (hi - lo) / bins AS w, bins FROM bounds),
binned AS (
    SELECT LEAST(CAST(FLOOR((v.x - e.lo) / e.w) AS BIGINT) + 1, e.bins) AS bin
    FROM vals v CROSS JOIN edges e
),
spine AS (SELECT CAST(s.bin AS BIGINT) AS bin FROM edges e, LATERAL range(1, e.bins + 1) s(bin))
SELECT spine.bin, e.lo + (spine.bin - 1) * e.w AS bin_start, e.lo + spine.bin * e.w AS bin_end,
       COUNT(binned.bin) AS value_count
FROM spine CROSS JOIN edges e
LEFT JOIN binned ON binned.bin = spine.bin
GROUP BY spine.bin, e.lo, e.w
ORDER BY spine.bin
