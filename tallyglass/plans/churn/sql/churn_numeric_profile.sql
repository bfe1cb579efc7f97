WITH samples AS ${continuous_feature_values}
SELECT series AS feature, * EXCLUDE (series, outliers) FROM ${summary_of_samples}
