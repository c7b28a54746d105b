SELECT 'order_lines' AS table_name, 'orderkey' AS column_name, count(*) AS row_count, count(*) - count(orderkey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'linenumber' AS column_name, count(*) AS row_count, count(*) - count(linenumber) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'orderdate' AS column_name, count(*) AS row_count, count(*) - count(orderdate) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'deliverydate' AS column_name, count(*) AS row_count, count(*) - count(deliverydate) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'customerkey' AS column_name, count(*) AS row_count, count(*) - count(customerkey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'storekey' AS column_name, count(*) AS row_count, count(*) - count(storekey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'productkey' AS column_name, count(*) AS row_count, count(*) - count(productkey) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unitprice' AS column_name, count(*) AS row_count, count(*) - count(unitprice) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'netprice' AS column_name, count(*) AS row_count, count(*) - count(netprice) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unitcost' AS column_name, count(*) AS row_count, count(*) - count(unitcost) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'currencycode' AS column_name, count(*) AS row_count, count(*) - count(currencycode) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'exchangerate' AS column_name, count(*) AS row_count, count(*) - count(exchangerate) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count FROM order_lines
UNION ALL
SELECT 'shoppers' AS table_name, 'customerkey' AS column_name, count(*) AS row_count, count(*) - count(customerkey) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'geoareakey' AS column_name, count(*) AS row_count, count(*) - count(geoareakey) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'startdt' AS column_name, count(*) AS row_count, count(*) - count(startdt) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'enddt' AS column_name, count(*) AS row_count, count(*) - count(enddt) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'continent' AS column_name, count(*) AS row_count, count(*) - count(continent) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'title' AS column_name, count(*) AS row_count, count(*) - count(title) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'givenname' AS column_name, count(*) AS row_count, count(*) - count(givenname) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'middleinitial' AS column_name, count(*) AS row_count, count(*) - count(middleinitial) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'surname' AS column_name, count(*) AS row_count, count(*) - count(surname) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'streetaddress' AS column_name, count(*) AS row_count, count(*) - count(streetaddress) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'statefull' AS column_name, count(*) AS row_count, count(*) - count(statefull) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'zipcode' AS column_name, count(*) AS row_count, count(*) - count(zipcode) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'countryfull' AS column_name, count(*) AS row_count, count(*) - count(countryfull) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'birthday' AS column_name, count(*) AS row_count, count(*) - count(birthday) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'age' AS column_name, count(*) AS row_count, count(*) - count(age) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'occupation' AS column_name, count(*) AS row_count, count(*) - count(occupation) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'company' AS column_name, count(*) AS row_count, count(*) - count(company) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'vehicle' AS column_name, count(*) AS row_count, count(*) - count(vehicle) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'latitude' AS column_name, count(*) AS row_count, count(*) - count(latitude) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'longitude' AS column_name, count(*) AS row_count, count(*) - count(longitude) AS null_count FROM shoppers
UNION ALL
SELECT 'products' AS table_name, 'productkey' AS column_name, count(*) AS row_count, count(*) - count(productkey) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'productcode' AS column_name, count(*) AS row_count, count(*) - count(productcode) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'productname' AS column_name, count(*) AS row_count, count(*) - count(productname) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'manufacturer' AS column_name, count(*) AS row_count, count(*) - count(manufacturer) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand' AS column_name, count(*) AS row_count, count(*) - count(brand) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'color' AS column_name, count(*) AS row_count, count(*) - count(color) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'weightunit' AS column_name, count(*) AS row_count, count(*) - count(weightunit) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'weight' AS column_name, count(*) AS row_count, count(*) - count(weight) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost' AS column_name, count(*) AS row_count, count(*) - count(cost) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) - count(price) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'categorykey' AS column_name, count(*) AS row_count, count(*) - count(categorykey) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'categoryname' AS column_name, count(*) AS row_count, count(*) - count(categoryname) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategorykey' AS column_name, count(*) AS row_count, count(*) - count(subcategorykey) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategoryname' AS column_name, count(*) AS row_count, count(*) - count(subcategoryname) AS null_count FROM products
UNION ALL
SELECT 'stores' AS table_name, 'storekey' AS column_name, count(*) AS row_count, count(*) - count(storekey) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'storecode' AS column_name, count(*) AS row_count, count(*) - count(storecode) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'geoareakey' AS column_name, count(*) AS row_count, count(*) - count(geoareakey) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'countrycode' AS column_name, count(*) AS row_count, count(*) - count(countrycode) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'countryname' AS column_name, count(*) AS row_count, count(*) - count(countryname) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'opendate' AS column_name, count(*) AS row_count, count(*) - count(opendate) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'closedate' AS column_name, count(*) AS row_count, count(*) - count(closedate) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) - count(description) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'squaremeters' AS column_name, count(*) AS row_count, count(*) - count(squaremeters) AS null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count FROM stores
UNION ALL
SELECT 'calendar_days' AS table_name, 'calendar_date' AS column_name, count(*) AS row_count, count(*) - count(calendar_date) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'datekey' AS column_name, count(*) AS row_count, count(*) - count(datekey) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'year' AS column_name, count(*) AS row_count, count(*) - count(year) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'yearquarter' AS column_name, count(*) AS row_count, count(*) - count(yearquarter) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'yearquarternumber' AS column_name, count(*) AS row_count, count(*) - count(yearquarternumber) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'quarter' AS column_name, count(*) AS row_count, count(*) - count(quarter) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'yearmonth' AS column_name, count(*) AS row_count, count(*) - count(yearmonth) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'yearmonthshort' AS column_name, count(*) AS row_count, count(*) - count(yearmonthshort) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'yearmonthnumber' AS column_name, count(*) AS row_count, count(*) - count(yearmonthnumber) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'month' AS column_name, count(*) AS row_count, count(*) - count(month) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'monthshort' AS column_name, count(*) AS row_count, count(*) - count(monthshort) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'monthnumber' AS column_name, count(*) AS row_count, count(*) - count(monthnumber) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'dayofweek' AS column_name, count(*) AS row_count, count(*) - count(dayofweek) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'dayofweekshort' AS column_name, count(*) AS row_count, count(*) - count(dayofweekshort) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'dayofweeknumber' AS column_name, count(*) AS row_count, count(*) - count(dayofweeknumber) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'workingday' AS column_name, count(*) AS row_count, count(*) - count(workingday) AS null_count FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'workingdaynumber' AS column_name, count(*) AS row_count, count(*) - count(workingdaynumber) AS null_count FROM calendar_days
UNION ALL
SELECT 'fx_rates' AS table_name, 'rate_date' AS column_name, count(*) AS row_count, count(*) - count(rate_date) AS null_count FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'fromcurrency' AS column_name, count(*) AS row_count, count(*) - count(fromcurrency) AS null_count FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'tocurrency' AS column_name, count(*) AS row_count, count(*) - count(tocurrency) AS null_count FROM fx_rates
UNION ALL
SELECT 'fx_rates' AS table_name, 'exchange_rate' AS column_name, count(*) AS row_count, count(*) - count(exchange_rate) AS null_count FROM fx_rates
