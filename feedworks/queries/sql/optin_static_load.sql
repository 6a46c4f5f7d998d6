-- uses: staged_lines
SELECT member[:-5] AS table_name, nullif(f[1], '') AS customer_name, nullif(f[2], '') AS entry
FROM staged_lines
WHERE kind = 'static' AND len(f) = 2
  AND member IN ('customer.txt', 'customer_owner.txt', 'customer_region.txt', 'vendor_type.txt')
