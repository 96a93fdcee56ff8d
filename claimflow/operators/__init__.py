"""DataFrame -> DataFrame operators: versions, trailing windows, rules, profiles."""
