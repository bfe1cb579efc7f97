"""Bank churn analysis: customer profiling, churn drivers and risk scoring."""
