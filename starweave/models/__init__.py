"""Rating predictors and recommenders."""
