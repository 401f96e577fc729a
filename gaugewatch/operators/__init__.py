"""DataFrame-to-DataFrame operators that chain with ``DataFrame.transform`` and are independent of table locations."""
