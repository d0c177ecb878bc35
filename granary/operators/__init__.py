"""DataFrame operators: ranking, descriptive statistics, tests, survey design,
model evaluation, explanation, spatial statistics, scoring and targeting."""
