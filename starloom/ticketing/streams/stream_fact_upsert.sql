SELECT k.*, line_id FROM keyed_bookings k JOIN current_bookings USING (booking_id)
