"""Brute-force reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the production jobs. Each public function takes `Tables` and returns the
expected rows for the report of the same name.
"""
