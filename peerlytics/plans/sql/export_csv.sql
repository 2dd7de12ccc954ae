-- The exported review log read back equals the review log, repeats included.
SELECT id, check_id, checking_peer, state, time FROM p2p
