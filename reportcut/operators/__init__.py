"""Layout-driven DataFrame operators: segment hits, fields, keep rules, match keys."""
