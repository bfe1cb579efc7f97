WITH samples AS ${ratings_and_bills}
SELECT series AS measure, * EXCLUDE (series) FROM ${density_of_samples}
