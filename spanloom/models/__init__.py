"""Statistical trace models: prediction, workload clustering, forecasting and slowdown analysis."""
