-- with: sliding_windows
SELECT unique_id, cutoff, split, past AS encoder_y, future AS decoder_y FROM sliding_windows WHERE split IS NOT NULL
