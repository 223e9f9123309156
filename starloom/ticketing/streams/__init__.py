"""Tables updated incrementally from each micro-batch of the bookings stream."""
