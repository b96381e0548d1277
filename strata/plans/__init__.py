"""The retail lakehouse tables, reports, analytics and audits as DataFrame functions."""
