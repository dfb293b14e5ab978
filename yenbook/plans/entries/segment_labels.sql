-- The Japanese segment labels, as one map.
SELECT MAP {'法人資産': 'corporate', '個人資産': 'personal', '法人投資': 'corporate_invest', '個人投資': 'personal_invest'}
