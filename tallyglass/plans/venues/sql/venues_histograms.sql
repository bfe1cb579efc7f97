WITH samples AS ${ratings_and_bills}
SELECT series AS measure, bin, lower_edge, upper_edge, n FROM ${histogram_of_samples}
