"""Models of domain behaviour. Training runs in Spark, and only the few model parameters are collected to the driver."""
