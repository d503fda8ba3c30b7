SELECT sold_as_vacant, COUNT(sold_as_vacant) AS vacancy_count
FROM property_sales
GROUP BY sold_as_vacant
ORDER BY vacancy_count
