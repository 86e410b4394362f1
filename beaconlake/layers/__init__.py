"""DataFrame transformations that define the data model, from device messages through Bronze and Silver to Gold."""
