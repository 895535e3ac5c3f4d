"""Profile and segment the users of question-and-answer sites with PySpark."""
