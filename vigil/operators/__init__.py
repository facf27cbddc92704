"""DataFrame operators: windowed statistics, detection rules, normalization,
correlation, reports and table queries."""
