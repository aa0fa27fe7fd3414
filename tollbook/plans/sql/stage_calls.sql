-- views: staged
SELECT * FROM staged
