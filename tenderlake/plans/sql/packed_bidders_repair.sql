SELECT * FROM @unpacked_bidders
