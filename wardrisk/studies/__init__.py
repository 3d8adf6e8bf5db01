"""Study definitions: cohort criteria, outcome rules and features."""
