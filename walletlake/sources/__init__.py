"""Readers and writers for the raw text inbox, the date-partitioned lake and the keyed stores."""
