WITH numbered AS (
    SELECT *,
           ROW_NUMBER() OVER w AS row_num,
           MIN(unique_id) OVER w AS kept_unique_id
    FROM property_sales
    WINDOW w AS (PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (row_num) FROM numbered WHERE row_num > 1
