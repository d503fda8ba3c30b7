SELECT *, CAST(sale_date AS DATE) AS sale_date_converted FROM property_sales
