SELECT * FROM table_summaries
