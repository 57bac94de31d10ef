"""orderpulse: Spark analytics over food-delivery order status logs.

The library turns a raw status-event log into per-order facts (order time,
postal code, final partner, milestone times) and from those builds the
monthly delivery report, the per-customer report, time-travel views,
data-quality lists and streaming versions of the reports.  Every step is a
DataFrame -> DataFrame function made of built-in Spark expressions.
"""

__version__ = "0.1.0"
