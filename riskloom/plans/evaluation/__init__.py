"""Jobs that evaluate model scores on booked loans."""
