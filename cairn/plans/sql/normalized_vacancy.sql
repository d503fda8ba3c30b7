SELECT * REPLACE (
           CASE WHEN sold_as_vacant = 'Y' THEN 'Yes'
                WHEN sold_as_vacant = 'N' THEN 'No'
                ELSE sold_as_vacant END AS sold_as_vacant)
FROM property_sales
