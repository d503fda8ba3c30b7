WITH parts AS (
    SELECT *, string_split(replace(owner_address, ',', '.'), '.') AS p FROM property_sales
)
SELECT * EXCLUDE (p),
       CASE WHEN len(p) <= 4 THEN NULLIF(p[-3], '') END AS owner_split_address,
       CASE WHEN len(p) <= 4 THEN NULLIF(p[-2], '') END AS owner_split_city,
       CASE WHEN len(p) <= 4 THEN NULLIF(p[-1], '') END AS owner_split_state
FROM parts
