SELECT n::INT AS month, monthname(make_date(2000, n, 1)) AS title, lower(title) AS name
FROM range(1, 13) AS numbers(n)
