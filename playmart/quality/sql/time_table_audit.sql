SELECT unnest(['hour', 'day', 'week', 'month', 'year', 'weekday']) AS column_name, count(*) AS rows_checked,
       count(*) - unnest([count(hour), count(day), count(week), count(month), count(year), count(weekday)])
           AS null_rows,
       unnest([count(*) FILTER (hour <> hour(start_time)), count(*) FILTER (day <> day(start_time)),
               count(*) FILTER (week <> week(start_time)), count(*) FILTER (month <> month(start_time)),
               count(*) FILTER (year <> year(start_time)), count(*) FILTER (weekday <> isodow(start_time) - 1)])
           AS wrong_rows
FROM stored_time
