"""DataFrame transformations: typed rows, the star schema, KPIs and views."""
