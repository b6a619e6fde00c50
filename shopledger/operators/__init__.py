"""DataFrame-to-DataFrame operators: reports, rules, ids, loads and analytics."""
