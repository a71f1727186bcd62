"""Jobs that read and write stored data: loads, merges, maintenance and publishing."""
