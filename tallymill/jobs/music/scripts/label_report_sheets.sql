US-->SELECT * FROM label_week_us ORDER BY week_plays DESC, label_name;

WW-->SELECT * FROM label_week_ww ORDER BY week_plays DESC, label_name;
