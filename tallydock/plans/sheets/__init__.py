"""Jobs that reshape the shops' pivot workbooks into tidy rows."""
