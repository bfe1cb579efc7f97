"""Analysis of a city's food venues: categories and the drivers of ratings and bills."""
