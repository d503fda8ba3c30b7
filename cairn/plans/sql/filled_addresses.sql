SELECT a.* REPLACE (
           COALESCE(a.property_address,
                    (SELECT MIN(b.property_address) FROM property_sales b
                     WHERE b.parcel_id = a.parcel_id AND b.unique_id <> a.unique_id)) AS property_address)
FROM property_sales a
