"""Analytics as DataFrame transforms.

* ``parse`` - topic records to typed transactions; validation reasons.
* ``filters`` - amount threshold, keyword match.
* ``stats`` - per-user statistics and summaries.
* ``ranking`` - top users, rankings, recent high-value activity.
* ``ordering`` - distributed top-k, per-group first rows, global ranks.
* ``running`` - hot-key-safe running totals.
* ``batches`` - the offset log: batch membership, resume points, timings.
* ``progress`` - statistics as they stood after each committed batch.
* ``dedup`` - exactly-once views, duplicate and reconciliation audits.
* ``changelog`` - merging and validating the statistics changelog.
* ``audit`` - schema drift, validation summary, order and lateness.
* ``approx`` - sketches, heavy hitters, samples.
* ``summaries`` - stored hourly summaries that answer any span of hours.
* ``lateness`` - what each watermark delay would drop.
* ``reports`` - text lines, segments, windowed spend, dashboard panels.
"""
