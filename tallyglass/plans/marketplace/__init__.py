"""Online marketplace: customer feature mart, reports and source data audit."""
