"""Feature engineering, training and evaluation. Only fitted statistics and trees are collected to the driver."""
