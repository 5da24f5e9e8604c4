"""DataFrame-to-DataFrame operators.

None of them collects rows to the driver; a few run one small counting job while building
their plan (the product-list size check, the number of selling registers).
"""
