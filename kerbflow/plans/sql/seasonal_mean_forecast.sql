-- uses: seasonal_hours
SELECT junction_name, local_date, local_hour, split, violations, junc_hour_mean, junc_dow_mean FROM seasonal_hours
