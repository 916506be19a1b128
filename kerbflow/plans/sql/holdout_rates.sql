-- uses: station_hour_validation_rates
SELECT rate, validated FROM station_hour_validation_rates WHERE period = 'holdout' AND rate IS NOT NULL
