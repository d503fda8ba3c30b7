WITH filled AS (
    SELECT a.* REPLACE (
               COALESCE(a.property_address,
                        (SELECT MIN(b.property_address) FROM property_sales b
                         WHERE b.parcel_id = a.parcel_id AND b.unique_id <> a.unique_id)) AS property_address),
           CAST(a.sale_date AS DATE) AS sale_date_converted
    FROM property_sales a
),
split AS (
    SELECT * REPLACE (
               CASE WHEN sold_as_vacant = 'Y' THEN 'Yes'
                    WHEN sold_as_vacant = 'N' THEN 'No'
                    ELSE sold_as_vacant END AS sold_as_vacant),
           CASE WHEN strpos(property_address, ',') > 0
                THEN substr(property_address, 1, strpos(property_address, ',') - 1)
                ELSE property_address END AS property_split_address,
           CASE WHEN strpos(property_address, ',') > 0
                THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city,
           string_split(replace(owner_address, ',', '.'), '.') AS p
    FROM filled
),
numbered AS (
    SELECT *,
           CASE WHEN len(p) <= 4 THEN NULLIF(p[-3], '') END AS owner_split_address,
           CASE WHEN len(p) <= 4 THEN NULLIF(p[-2], '') END AS owner_split_city,
           CASE WHEN len(p) <= 4 THEN NULLIF(p[-1], '') END AS owner_split_state,
           ROW_NUMBER() OVER (
               PARTITION BY parcel_id, property_address, sale_price, sale_date_converted, legal_reference
               ORDER BY unique_id) AS row_num
    FROM split
)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, sold_as_vacant, owner_name, acreage,
       land_value, building_value, total_value, year_built, bedrooms, full_bath, half_bath,
       sale_date_converted, property_split_address, property_split_city,
       owner_split_address, owner_split_city, owner_split_state
FROM numbered
WHERE row_num = 1
