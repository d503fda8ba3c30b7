SELECT * FROM property_sales WHERE property_address IS NULL
