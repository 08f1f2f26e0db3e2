"""Machine learning on warehouse data. Predictive models are trained on historical data only."""
