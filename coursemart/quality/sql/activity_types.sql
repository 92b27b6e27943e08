-- The accepted kinds of learning resource.
SELECT unnest([
    'dataplus', 'dualpane', 'externalquiz', 'folder', 'forumng', 'glossary', 'homepage', 'htmlactivity',
    'oucollaborate', 'oucontent', 'ouelluminate', 'ouwiki', 'page', 'questionnaire', 'quiz', 'repeatactivity',
    'resource', 'sharedsubpage', 'subpage', 'url'
])
