"""Data quality: expectation suites, the check log, row rules, profiles and load monitors."""
