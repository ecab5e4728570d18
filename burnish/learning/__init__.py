"""Models trained on cleaned data with Spark ML: churn prediction, imputation and segmentation."""
