"""DataFrame -> DataFrame operators: reports, features, scoring, tenancy and silver."""
