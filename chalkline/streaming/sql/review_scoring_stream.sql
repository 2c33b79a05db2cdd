SELECT DISTINCT school_name, address, review, polarity, subjectivity, sentiment FROM {{review_sentiment_analysis}}
