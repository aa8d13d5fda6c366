"""The jobs, one function ``(spark, base_dir) -> DataFrame`` each, by domain.

- ``invoices``, ``invoice_streams``: point-of-sale invoice messages (decode,
  flatten, rewards, notifications, Avro export/import, store-level figures).
- ``trades``, ``sensors``: event-time windows, running positions, statistics.
- ``ads``: impressions and clicks, stream-stream joins and attribution.
- ``logins``, ``accounts``: the login stream against the keyed user table, and
  the accounts in a relational database over JDBC.
- ``logs``: bounded slices, republishing and profiles of the archived logs.
- ``retail``, ``retail_columns``, ``retail_io``: shop invoice lines (spend,
  ranks, grouping sets, sampling, estimates, column transforms, storage).
- ``flights``, ``activity``, ``words``: flight summaries, app user activity and
  document words.
"""
