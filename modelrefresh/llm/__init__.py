"""Jobs that prepare text corpora for training language models, on Spark.

Each module holds one operator over a DataFrame of documents or web pages;
``queries`` applies them to whole tables. Operators read only the columns
they are given by name, so further columns of any name pass by untouched.
"""
