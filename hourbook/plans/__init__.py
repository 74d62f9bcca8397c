"""Batch jobs, organized by business area.

A job takes a session and a source (see ``Firm``) and returns a DataFrame. Jobs that write also
take an ``output`` folder. A ``.sql`` file named after a job is its reference implementation in
plain DuckDB SQL, not designed to scale; the tests compare the two results.
"""
