"""Fleet models for forecasting, day-type clustering and normal sensor behaviour."""
